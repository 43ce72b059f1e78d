"""DataFrame -> DataFrame operators.

* ``quantiles``  -- frequency tables, merges, running counts, exact deciles by the
  rounded-rank and cumulative-frequency rules, the k smallest values, approximate deciles.
* ``joins``      -- trip-key and driver-key joins (hot keys salted), unmatched lines,
  repeated keys, regression sums over the driver-key join without forming pairs.
* ``regression`` -- per-row terms, tagged records, exact sums, closed-form, weighted and
  two-predictor fits, HC0 standard errors.
* ``positions``  -- row positions in files, file offsets, global rows, position-wise
  pairing of files, key checks, line numbers for text scans.
* ``ranking``    -- block-wise row numbers and exact repeatable samples.
* ``parsing``    -- field picking, strict numeric parsing of raw lines, fare-line
  statuses, tagged regression records.
* ``bootstrap``  -- Bag of Little Bootstraps: bags, resample weights, replicate fits,
  standard errors, intervals.
* ``basics``     -- lookups of rows by position.
"""
