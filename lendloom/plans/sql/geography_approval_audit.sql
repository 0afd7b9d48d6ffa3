-- uses: priced_loans
SELECT
    area_kind,
    coalesce(place, '__missing__') AS area,
    count(*) AS n_loans,
    avg(approved::INTEGER) AS approval_rate,
    avg(is_charged_off) AS default_rate,
    avg(p_champion) AS mean_predicted,
    approval_rate / (SELECT nullif(avg(approved::INTEGER), 0) FROM priced_loans) AS approval_ratio
FROM priced_loans UNPIVOT INCLUDE NULLS (place FOR area_kind IN (addr_state, zip_code))
GROUP BY area_kind, area
