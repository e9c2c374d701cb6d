"""Rule-based detection over JSON event logs, built on Spark DataFrames.

Events arrive as JSON text (from a message topic, a landed table or JSON-array
files).  Detection rules arrive the same way, one JSON rule per message.  The
package decodes both, validates the rules, and tests every event against the
rule set with built-in Spark expressions: the rule set is a small table that is
broadcast to every task, so events are never shuffled for matching.

Sub-packages:

* ``functions`` -- column expressions shared by the jobs (JSON text, numbering).
* ``sources``   -- readers and writers for topics, landed tables and files.
* ``operators`` -- decoding, clause tests, rule conditions and detection.
* ``plans``     -- reports built on detection output (counts, overlap, ...).
* ``streaming`` -- continuous rule log and continuous detection.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
