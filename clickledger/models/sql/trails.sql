-- Each trail with its channels in order.
-- uses: trail_touches
SELECT converted_at IS NOT NULL AS converted, list(channel ORDER BY place) AS channels
FROM trail_touches
GROUP BY user_pseudo_id, converted_at
