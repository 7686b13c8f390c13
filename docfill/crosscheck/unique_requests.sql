SELECT DISTINCT * FROM index_request
