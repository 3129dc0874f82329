"""Jobs: each binds operators to the raw tables in a folder and returns its result.

A job function takes ``(spark, folder)`` where ``folder`` holds one Parquet
file per table, plus an optional output folder for the tables it writes.

Modules: ``articles`` (dump parsing, language ranking and index, bracket and
symbol audits), ``questions`` (postings, best answers, vectors, samples,
integer k-means, cluster report), ``survey`` (column classes, summary, cohorts),
``weather`` (stations, located readings, averages, quality, key sets, coldest
readings, cells, nearest station), ``maps`` (grids, normals, anomalies, world
images, tile pyramids, residuals, tile catalogue), ``feeds`` (posts, strict
decoding, export, keyed sets, filters, audits, prefix codes), ``words``
(anagrams, containment), ``images`` (pixels, blur, quantization, PNG export),
``bodies`` and ``terrain`` (spatial aggregates, k-means, line of sight),
``moves`` (reachable states, shortest moves), ``signals`` (change stream and
latest values) and ``streams`` (post upserts, incremental averages).
"""
