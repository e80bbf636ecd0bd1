-- The column ts in UTC on the 12-hour clock of delivered lines.
strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%I:%M:%S')
