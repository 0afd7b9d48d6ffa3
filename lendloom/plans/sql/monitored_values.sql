-- uses: monitored_loans
SELECT feature, kind, if(split = 'test', split, NULL) AS period, number, level FROM model_inputs
UNION ALL
SELECT '(score)', 'numeric', if(split = 'test', vintage, NULL), p, NULL
FROM monitored_loans
WHERE model = 'champion'
