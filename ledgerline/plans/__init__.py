"""Jobs over the stored tables: each takes a session and the folder holding the
tables (``txn_messages``, ``txn_store``, ``search_docs``, ``collection_docs``)
and returns a DataFrame. SQL constants beside a job state the same result in
DuckDB SQL over views named like the tables; the tests compare the two."""
