-- uses: column_scores as score_rows, score_quality
SELECT
    column_name,
    category,
    coalesce(known.n, 0) AS n_usable,
    if(known.n >= 1000, greatest(known.auc, 1 - known.auc), NULL) AS auc_alone,
    greatest(flag.auc, 1 - flag.auc) AS auc_missing
FROM column_contract
LEFT JOIN score_quality AS known ON known.grp = column_name
LEFT JOIN score_quality AS flag ON flag.grp = column_name || ' is missing'
WHERE value_type <> 'string' AND column_name <> 'id'
