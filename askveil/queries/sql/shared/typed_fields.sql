-- The classified fields, read as a number, as a date, and at their rule's granularity.
SELECT *, try_cast(regexp_extract(trimmed, '^[+-]?\d{1,18}$') AS BIGINT) AS n,
       if(trimmed LIKE '0000%', NULL,
          try_cast(regexp_extract(trimmed, '^\d{4}-\d\d-\d\d') AS DATE)) AS d,
       if(granularity = 'decade', 10, 5) AS width,
       n - (n % width + width) % width AS low,
       CASE WHEN granularity = 'year' THEN strftime(d, '%Y')
            WHEN granularity = 'quarter' THEN strftime(d, '%Y-Q') || quarter(d)
            WHEN granularity = 'month' THEN strftime(d, '%Y-%m')
            WHEN granularity IN ('decade', 'range_5') THEN low || '-' || (low + width - 1)
            WHEN granularity = 'prefix_3' THEN left(replace(value, ' ', ''), 3)
            WHEN granularity = 'prefix_4' THEN left(replace(value, ' ', ''), 4)
       END AS by_granularity
FROM classified_fields
