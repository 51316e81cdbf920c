SELECT dimension, label, pick_count FROM $label_totals
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY pick_count DESC, label) <= 10
    OR dimension IN ('team', 'against')
