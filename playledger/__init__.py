"""Track game accounts over time with Spark.

Each run (a *session*) fetches a list of accounts and lands the platform's JSON responses. This
package decodes the responses, stores one profile per account and one snapshot per run and account,
and builds summaries, rankings, histories and reports from them.
"""

__version__ = "0.2.0"
