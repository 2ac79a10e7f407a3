"""DataFrame -> DataFrame operators: cleaning, RFM, quantiles, labels, joins, KPIs, profile, quality, history."""
