SELECT id, amount_value, millis AS booked_millis, time_state FROM postings
