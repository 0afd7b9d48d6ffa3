-- uses: bundle_scoring
WITH banded AS (
    SELECT (floor(points / 10) * 10)::BIGINT AS band, p_scorecard, is_charged_off
    FROM bundle_scoring JOIN modelled_loans USING (id, split)
    WHERE split = 'test'
)
SELECT
    points_from,
    count(*) FILTER (band = points_from) AS n_loans,
    avg(is_charged_off) FILTER (band = points_from) AS default_rate,
    avg(p_scorecard) FILTER (band = points_from) AS mean_predicted,
    count(*) / (SELECT count(*) FROM banded) AS approval_rate,
    avg(is_charged_off) AS book_default_rate
FROM (SELECT DISTINCT band AS points_from FROM banded) JOIN banded ON band >= points_from
GROUP BY points_from
