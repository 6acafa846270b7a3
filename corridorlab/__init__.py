"""corridorlab: traffic-simulation result reports as Spark DataFrame jobs.

The package turns the exports of a micro-simulation study (node results,
link segment results, network performance, per-vehicle travel-time records
and detector records, for many scenarios and runs) into the reports a
traffic engineer reads: intersection delay and level of service, segment
travel time, speed and person delay, bus headway regularity, corridor speed
and density profiles and network-wide summaries, with data-quality checks on
every input.

Layout:

* ``functions``  -- Column -> Column helpers (key parsing, grades, measures)
* ``sources``    -- reading tables and raw export lines, writing report tables
* ``operators``  -- DataFrame -> DataFrame building blocks of the reports
* ``plans``      -- end-to-end jobs; each takes ``(spark, folder)``
* ``streaming``  -- continuous ingestion of delivered export files
"""

__version__ = "0.1.0"
