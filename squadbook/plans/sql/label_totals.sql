-- Mean points and number of active picks for each non-null label of the four dimensions.
SELECT dimension, label, avg(mult_points) AS mean_points, count(*) AS pick_count
FROM $labelled_picks UNPIVOT (label FOR dimension IN (web_name, element_type, team, against))
GROUP BY dimension, label
