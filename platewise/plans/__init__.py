"""Predefined queries over a folder of tables.

Each query takes a session and ``sf_dir``, the source folder described in ``sources.tables``, and
returns a DataFrame. Intermediate outputs are written to a scratch folder, unless the query runs
inside ``sources.outputs.keeping_outputs``.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
