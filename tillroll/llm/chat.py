"""Format conversations as training text, with Spark expressions only.

Turns are collected as structs and sorted, adjacent turns of one role become
one block, and blocks are joined into one string. Control strings inside texts
are escaped, so the original turns can be read back from the formatted text.

    <|im_start|>user
    first message<|im_sep|>second message<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Stands for a line break inside a role, which its own line would end.
BREAK = "<|im_line|>"
TRAINED = "assistant"


def escaped(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so no control string is left in ``text``."""
    return F.when(F.contains(text, F.lit("|")), F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")).otherwise(text)


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.when(F.contains(text, F.lit("|")), F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")).otherwise(text)


def format_conversations(turns: DataFrame, trained: str = TRAINED) -> DataFrame:
    """One row per conversation with its formatted text and loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not used. Turns are ordered by ``turn``, ties by role and text, and
    repeated rows are repeated turns. Null texts and roles count as empty,
    null turns come first, and rows with a null ``conv_id`` form one
    conversation.

    Returns ``conv_id``; ``blocks``, the merged turns as (role, texts);
    ``pieces``, the formatted text in parts, each with ``loss`` true if a model
    is trained on it; and ``formatted``, all parts joined. Only texts of the
    role ``trained`` are under the loss mask. The work grows linearly with a
    conversation; its text has to fit into one row, as in any such format.
    """
    clean = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    sorted_ = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    opens = lambda at: (at == 0) | (F.col("turns")[F.greatest(at - 1, F.lit(0))]["role"] != F.col("turns")[at]["role"])
    marked = sorted_.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), opens))
    merged = marked.withColumn("blocks", F.transform("starts", lambda start, k: F.struct(
        F.col("turns")[start]["role"].alias("role"),
        F.slice(F.col("turns"), start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start)["text"].alias("texts"),
    )))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    heading = lambda block: F.concat(F.lit(BEGIN), F.replace(escaped(block["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    written = lambda block: F.concat(
        F.array(piece(heading(block), F.lit(False))),
        F.flatten(F.transform(block["texts"], lambda text, k: F.array(
            piece(F.when(k > 0, F.lit(NEXT)).otherwise(F.lit("")), F.lit(False)), piece(escaped(text), block["role"] == trained)))),
        F.array(piece(F.lit(f"{END}\n"), F.lit(False))),
    )
    pieces = merged.select("conv_id", "blocks", F.flatten(F.transform("blocks", written)).alias("pieces"))
    return pieces.withColumn("formatted", F.array_join(F.col("pieces.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The original turns, as an array of (role, text), read from a formatted text."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescaped(F.replace(F.substring_index(block, "\n", 1), F.lit(BREAK), F.lit("\n")))
        body = F.substring(block, F.length(F.substring_index(block, "\n", 1)) + 2, F.length(block))
        texts = F.split(F.substring_index(body, END, 1), r"<\|im_sep\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and checksums of each conversation, read back from its formatted text and loss mask."""
    done = format_conversations(turns).select("conv_id", "formatted", "pieces")
    read = done.withColumn("read", read_turns(F.col("formatted")))
    trained = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
    read = read.withColumn("trained", trained)
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
