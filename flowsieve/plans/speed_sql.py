"""DuckDB reference queries for the jobs in ``speed`` that produce exact results."""

_COMPLETED_CALLS = (
    "(SELECT * FROM scoring_calls WHERE isfinite(elapsed_s) AND elapsed_s > 0)"
)

LATENCY_REPORT = f"""
SELECT cores, batch_size, count(*) AS calls, count(*) * batch_size AS flows, sum(elapsed_s) AS total_s,
    avg(us) AS us_per_flow_mean, median(us) AS us_per_flow_p50, quantile_cont(us, 0.95) AS us_per_flow_p95,
    count(*) * batch_size / total_s AS flows_per_s, 1000000 / us_per_flow_p50 AS median_flows_per_s,
    us_per_flow_mean < 100 AS mean_gate, us_per_flow_p50 < 100 AS median_gate
FROM (SELECT *, elapsed_s * 1000000 / batch_size AS us FROM {_COMPLETED_CALLS}) GROUP BY cores, batch_size
"""

LATENCY_HISTOGRAM = f"""
WITH timings AS (
    SELECT batch_size, bins, elapsed_s * unit AS value
    FROM {_COMPLETED_CALLS} JOIN (VALUES (100, 10000, 25), (1, 1000, 30)) AS kinds(batch_size, unit, bins) USING (batch_size)
    WHERE cores = 1
), spans AS (
    SELECT batch_size, bins, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM timings GROUP BY batch_size, bins
), edges AS (
    SELECT batch_size, bin_no::INT AS bin_no, bin_no = bins - 1 AS is_last, lo + bin_no * (hi - lo) / bins AS bin_lo,
        if(is_last, hi, lo + (bin_no + 1) * (hi - lo) / bins) AS bin_hi
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM spans)
)
SELECT batch_size, bin_no, bin_lo, bin_hi, count(*) FILTER (value >= bin_lo AND (value < bin_hi OR is_last)) AS calls
FROM edges JOIN timings USING (batch_size) GROUP BY batch_size, bin_no, bin_lo, bin_hi
"""
