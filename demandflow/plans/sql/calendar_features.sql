-- Calendar fields of every unpacked benchmark value.
SELECT series_id, pos, ds, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
  CAST(day(ds) AS INTEGER) AS day, CAST(isodow(ds) AS INTEGER) AS weekday, CAST(dayofyear(ds) AS INTEGER) AS day_of_year,
  CAST(hour(ds) AS INTEGER) AS hour, CAST(minute(ds) AS INTEGER) AS minute
FROM (__unpack_benchmark_series__)
