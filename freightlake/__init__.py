"""freightlake: a Spark-native shipment-event lake.

Shipment trackers publish one keyed JSON message per status change. This
package lands those messages in a raw (bronze) table, cleans them into one
row per event (silver), models the clean events as a star schema, computes
KPI marts and operational reports over them, and exports gold tables to an
external database. Every transformation is a DataFrame function built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.

Sub-packages:

* ``functions``  column expressions (parsing, flags, keys, calendar parts)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    table and topic I/O, upsert, export
* ``streaming``  Structured Streaming jobs over the topic
* ``plans``      ready-made jobs that read a folder of tables and return results
"""

__version__ = "0.1.0"
