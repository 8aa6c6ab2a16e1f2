-- Shapley values, with sets of channels as bit masks.
-- uses: trails
WITH players(channel, bit) AS (
    VALUES ('direct', 1), ('organic_search', 2), ('other', 4), ('paid_search', 8), ('referral', 16)
),
masked AS (
    SELECT converted, (SELECT sum(bit)::INT FROM players WHERE channel IN channels) AS mask
    FROM trails
),
worths AS (
    SELECT
        members,
        (SELECT ifnull(avg(converted::INT), 0) FROM masked WHERE mask & members = mask) AS worth
    FROM range(32) AS sets(members)
)
SELECT
    channel,
    (SELECT count(*) FROM masked WHERE mask & bit > 0) AS trails,
    (SELECT count(*) FROM masked WHERE mask & bit > 0 AND converted) AS converted_trails,
    sum(
        (after.worth - before.worth)
        * factorial(bit_count(before.members)) * factorial(4 - bit_count(before.members)) / 120
    ) AS shapley_value
FROM players
JOIN worths AS before ON before.members & bit = 0
JOIN worths AS after ON after.members = before.members + bit
GROUP BY channel, bit
