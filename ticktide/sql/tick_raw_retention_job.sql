-- Raw ticks traded within 24 hours of as_of.
SELECT id, price, time, highorlow FROM ticks_raw WHERE time > 1738713600 - 86400
