-- Every magazine with its place in name order.
SELECT *, row_number() OVER (ORDER BY name, magazine_id) AS sort_position FROM magazines
