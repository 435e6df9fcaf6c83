"""tillroll: retail sales ETL and reporting on Spark.

The library loads six raw retail sources (sales, users, card-detail pages, store API responses,
a product file and sale-time records), cleans and types them into a star schema, checks its keys,
publishes it, and answers revenue, channel, store, customer and timing questions over it. Every
step is a DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
