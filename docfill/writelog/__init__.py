"""Jobs that process the logs of write requests and the store's responses.

Both logs can contain duplicates. Requests are deduplicated by request id, and responses by
request id and attempt.
"""
