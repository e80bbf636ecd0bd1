-- By how many hours the column ts precedes the column batch_hour.
(epoch_us(batch_hour) - epoch_us(ts)) / 3600000000
