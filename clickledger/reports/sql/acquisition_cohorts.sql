-- Buyers and revenue per first-touch week, acquisition medium and week of age.
-- uses: staged_events
WITH users AS (
    SELECT
        user_pseudo_id,
        min(user_first_touch_timestamp) AS started_at,
        date_trunc('week', started_at AT TIME ZONE 'UTC')::DATE AS cohort_week,
        first(traffic_medium ORDER BY event_timestamp, traffic_medium) AS traffic_medium
    FROM staged_events
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
    HAVING started_at IS NOT NULL
),
cohorts AS (SELECT cohort_week, traffic_medium, count(*) AS cohort_users FROM users GROUP BY ALL),
spending AS (
    SELECT
        cohort_week, users.traffic_medium, user_pseudo_id, purchase_revenue,
        greatest(epoch_us(event_timestamp) - epoch_us(started_at), 0)
            // (168 * 3_600_000_000) AS age
    FROM staged_events
    JOIN users USING (user_pseudo_id)
    WHERE event_name = 'purchase'
    UNION ALL
    SELECT cohort_week, traffic_medium, NULL, NULL, 0 FROM cohorts
)
SELECT
    cohort_week, traffic_medium, age::INT AS age_weeks, cohort_users,
    count(DISTINCT user_pseudo_id) AS buyers,
    ifnull(sum(purchase_revenue), 0) AS revenue,
    sum(revenue) OVER (PARTITION BY cohort_week, traffic_medium ORDER BY age) / cohort_users
        AS cumulative_revenue_per_user
FROM spending
JOIN cohorts USING (cohort_week, traffic_medium)
GROUP BY cohort_week, traffic_medium, age, cohort_users
