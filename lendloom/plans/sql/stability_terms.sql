-- uses: baseline_values as decile_inputs, inner_deciles
-- Every bin in every period of drift_inputs, whose baseline rows have a null period.
WITH counts AS (
    SELECT
        feature,
        kind,
        period,
        CASE
            WHEN kind = 'categorical' THEN coalesce(level, '__missing__')
            WHEN number IS NOT NULL
                THEN (1 + coalesce(len([edge FOR edge IN edges IF edge <= number]), 0))::VARCHAR
        END AS bin,
        count(*) AS n
    FROM drift_inputs LEFT JOIN inner_deciles USING (feature)
    GROUP BY ALL
), bins AS (
    SELECT feature, bin FROM counts
    UNION SELECT feature, unnest(range(1, len(edges) + 2))::VARCHAR FROM inner_deciles
), sides AS (
    SELECT feature, periods.kind, period, bin, coalesce(base.n, 0) AS e, coalesce(later.n, 0) AS a
    FROM (SELECT DISTINCT feature, kind, period FROM counts WHERE period IS NOT NULL) AS periods
    JOIN bins USING (feature)
    LEFT JOIN (SELECT feature, bin, n FROM counts WHERE period IS NULL) AS base USING (feature, bin)
    LEFT JOIN counts AS later USING (feature, period, bin)
)
SELECT
    *,
    e / greatest(n_baseline, 1) AS expected_share,
    a / greatest(n_values, 1) AS actual_share,
    (greatest(actual_share, 1e-6) - greatest(expected_share, 1e-6))
        * ln(greatest(actual_share, 1e-6) / greatest(expected_share, 1e-6)) AS psi_contribution
FROM (
    SELECT *, sum(e) OVER cut AS n_baseline, (sum(a) OVER cut)::BIGINT AS n_values
    FROM sides
    WINDOW cut AS (PARTITION BY feature, period)
)
