"""rivulet: tweet enrichment, routing, storage and lookups as Spark jobs.

Raw tweet JSON arrives as text lines or topic messages. rivulet decodes it with a fixed
schema, extracts hashtags and the creation time, scores sentiment from caller-supplied
lemma and lexicon dictionaries, routes each tweet by whether it carries a location,
encodes it as keyed JSON, stores geolocated tweets partitioned by UTC date, and answers
lookups and reports over the stored tweets. Every transform is a plain
``DataFrame -> DataFrame`` function that works on batch and streaming input alike.
"""

__all__ = ["schemas"]
