"""Writers for topics and the tweet store."""
