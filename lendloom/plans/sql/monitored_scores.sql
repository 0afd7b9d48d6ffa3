-- uses: monitored_loans
SELECT model AS grp, p, y FROM monitored_loans WHERE split = 'test'
UNION ALL SELECT vintage, p, y FROM monitored_loans WHERE split = 'test' AND model = 'champion'
