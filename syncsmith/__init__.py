"""syncsmith: keep warehouse tables in sync with multi-tenant operational extracts, on Spark.

The package is organised by role:

* ``sources``   - reading the control tables, logs and raw extracts; JDBC sources and sinks;
                  warehouse table publication.
* ``functions`` - ``Column -> Column`` helpers (text cleansing, dates, masks, key lists, secrets).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (conform, dedupe, merge, schema,
                  tenancy, monitoring, profiling, sketches).
* ``plans``     - whole jobs over a folder of tables, each a function of ``(spark, root)``.
* ``streaming`` - Structured Streaming versions of the loads and rollups.
"""

__version__ = "0.1.0"
