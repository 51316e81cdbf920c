SELECT dimension, label, mean_points FROM $label_totals
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY mean_points DESC, label) <= 10
