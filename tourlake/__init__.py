"""tourlake: a travel agency's document, graph and vector analytics on Spark.

Raw tour and tourist documents are validated and upserted into keyed
collections, faceted, joined into popularity reports, analyzed as Russian
text, turned into a property graph and searched as vectors.  Every job is a
lazy DataFrame plan that Catalyst optimizes and the cluster executes; nothing
is funnelled through the driver.

Layout:

* ``sources``   - reading and writing tables and files with declared schemas
* ``functions`` - column expressions (validation, dates, text, vectors)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - the named batch jobs, each ``job(spark, tables_dir)``
* ``streaming`` - Structured Streaming versions of the ingest and facet jobs
"""

__version__ = "0.1.0"
