-- uses: default_losses
WITH dated AS (
    SELECT loss, greatest(scheduled_end_date, list_max([
        try_strptime(nullif(regexp_extract(written, '^ *([A-Za-z]{3}-[0-9]{4}) *$', 1), ''), '%b-%Y')
        FOR written IN [last_pymnt_d, settlement_date]
    ])) AS closed
    FROM default_losses
),
matured AS (SELECT year(closed) || 'Q' || quarter(closed) AS matured_in, loss FROM dated)
SELECT
    matured_by, count(*) AS n_charged_off, avg(loss) AS lgd_known,
    lgd_known - (SELECT avg(loss) FROM matured) AS error
FROM (SELECT DISTINCT matured_in AS matured_by FROM matured)
JOIN matured ON matured_in <= matured_by
GROUP BY matured_by
