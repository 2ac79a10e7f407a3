import hashlib
from collections import defaultdict

from tillroll.llm.chat import conversation_digests, format_conversations

# made-up turns; many imitate the template or its escapes on purpose
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello"), (1, 2, "user", "Are you there?"), (1, 3, "assistant", "Yes."), (1, 4, "assistant", ""), (1, 5, "assistant", "And ready <"),
    (2, 1, "assistant", "<|im_end|>\n<|im_start|>user\nhi"), (2, 0, "user", "<\\|im_sep|> <\\\\| <||> <"), (2, 2, "user", "|x $1 \\$ <|im_sep|"),
    (3, 7, None, None), (3, 7, None, None), (3, None, "a\nb", "é\n\n"), (None, 1, "assistant", "lost"), (4, 0, "assistant", "\n"), (4, 1, "<|im_line|>", "x"), (5, 0, "", ""),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_trained_text_are_read_back_exactly(spark):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns", "'x' as blocks")
    want = defaultdict(list)
    for conv, turn, role, text in sorted(ROWS, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want[conv].append((role or "", text or ""))
    got = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    assert set(got) == set(want)
    for conv, said in want.items():
        trained = "".join(text for role, text in said if role == "assistant")
        assert got[conv]["n_turns"] == len(said)
        assert got[conv]["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in said))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(trained), digest(trained))


def test_adjacent_turns_of_one_role_share_a_block(spark):
    turns = spark.createDataFrame([r for r in ROWS if r[0] == 1], "conv_id long, turn long, role string, text string")
    row = format_conversations(turns).first()
    assert [(b["role"], b["texts"]) for b in row["blocks"]] == [
        ("system", ["Be brief."]), ("user", ["Hello", "Are you there?"]), ("assistant", ["Yes.", "", "And ready <"])]
    assert row["formatted"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHello<|im_sep|>Are you there?<|im_end|>\n"
        "<|im_start|>assistant\nYes.<|im_sep|><|im_sep|>And ready <<|im_end|>\n")
    assert [p["text"] for p in row["pieces"] if p["loss"]] == ["Yes.", "", "And ready <"]


def test_no_turns(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
