"""tunelink: measure how music links are shared in social-media posts, on Spark.

The library reads a landed feed of JSON posts and a log of fetched link pages,
keeps the posts whose first link points at the music service, enriches each
post with the metadata of its linked page, routes the results into song,
album and playlist tables, and answers questions about who shares what.
Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function, so batch jobs and Structured Streaming jobs share the same code.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
