-- The line of a delivered event.
concat_ws(',', event_time, label, count_in, count_out, count_sum, domain, port, blocked)
