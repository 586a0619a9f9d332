SELECT scenario, to_timestamp(floor(epoch(computed_at) / 3600) * 3600) AS hour_start, count(*) AS n_results,
       count(*) FILTER (delay > 3600) AS n_late, max(delay) AS max_delay_seconds
FROM (
    SELECT DISTINCT *, floor((epoch_us(received_at) - epoch_us(computed_at)) / 1e6)::BIGINT AS delay
    FROM scenario_result
)
GROUP BY ALL
