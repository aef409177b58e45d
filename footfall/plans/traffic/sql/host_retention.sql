WITH seen AS (
    SELECT ip, date_trunc('week', "timestamp")::DATE AS week,
        min(week) OVER (PARTITION BY ip) AS cohort_week
    FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT ip) AS members FROM seen GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT ip) AS hosts, hosts / any_value(members) AS retention
FROM seen JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later
