"""Jobs and reports, each exposed as a function that takes a session and a snapshot folder and returns a DataFrame.

A snapshot is a folder of Parquet tables captured from a deployment (see ``snapshot.py``). Reports read it
directly. Jobs that write run in a fresh workspace in the shared folder, seeded from the snapshot, and return
their output, so they can be tested on real data without affecting the deployment.

Each module has a matching ``<module>_sql.py`` with equivalent DuckDB SQL, used as a reference in the tests.
"""

TOPICS = "extraction landing transformation publishing daily upkeep ledger audits streams reports".split()
