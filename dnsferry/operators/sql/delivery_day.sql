-- The UTC date of the column batch_hour.
make_timestamp(epoch_us(batch_hour))::DATE
