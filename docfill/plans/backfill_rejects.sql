SELECT * FROM rejected_rows
