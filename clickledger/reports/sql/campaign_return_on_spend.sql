-- Each touch's weight under six models, totalled per day and campaign beside the cost.
-- uses: journeys
WITH placed AS (
    SELECT
        *,
        count(*) OVER journey AS size,
        row_number() OVER (journey ORDER BY place) AS step,
        row_number() OVER (journey ORDER BY channel = 'direct', place DESC) AS preference,
        pow(0.5, age / (168 * 3_600_000_000)) AS faded
    FROM journeys
    WINDOW journey AS (PARTITION BY purchase)
),
entries AS (
    SELECT
        touch_date AS spend_date, source, medium, campaign, purchase_revenue, 0 AS cost,
        [
            (step = 1)::DOUBLE, (preference = 1)::DOUBLE, (step = size)::DOUBLE, 1 / size,
            faded / sum(faded) OVER (PARTITION BY purchase),
            CASE
                WHEN size <= 2 THEN 1 / size
                WHEN step IN (1, size) THEN 0.4
                ELSE 0.2 / (size - 2)
            END
        ] AS weights
    FROM placed
    UNION ALL
    SELECT cost_date, source, medium, campaign, 0, cost, NULL FROM campaign_costs
)
SELECT *, if(cost < 0.005, NULL, credited_revenue / cost) AS return_on_spend
FROM (
    SELECT
        model,
        spend_date,
        ifnull(source, '(unattributed)') AS source,
        ifnull(medium, '(unattributed)') AS medium,
        ifnull(campaign, '(unattributed)') AS campaign,
        ifnull(sum(weights[number]), 0) AS credited_purchases,
        ifnull(sum(weights[number] * purchase_revenue), 0) AS credited_revenue,
        ifnull(sum(cost), 0) AS cost
    FROM entries, (
        VALUES (1, 'first_click'), (2, 'last_click'), (3, 'chronological_last_click'),
            (4, 'linear'), (5, 'time_decay'), (6, 'position')
    ) AS models (number, model)
    GROUP BY 1, 2, 3, 4, 5
)
