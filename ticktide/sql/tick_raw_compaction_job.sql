-- Raw ticks without repeated rows.
SELECT DISTINCT id, price, time, highorlow FROM ticks_raw
