"""wedgeworks: directed-triangle and two-hop analytics on follower graphs, as Spark jobs.

A graph is an edge DataFrame ``(src bigint, dst bigint)``: one row per stored follow,
copies and self-loops allowed. Every function here takes and returns DataFrames and
leaves the physical plan to Spark; nothing is collected to the driver.

Sub-packages:

- ``sources``: typed readers and writers for edge and path text files, and the
  validator for raw edge lines.
- ``functions``: column expressions shared by the operators (id bounds, strict id parsing).
- ``operators``: the building blocks (id filter, copy weights, two-hop joins, closing
  joins, neighbour lists, degree-ordered triangle enumeration, skew-aware joins).
- ``plans``: end-to-end queries built from the operators (triangle counters, reports,
  batch merge, reach and suggestions, the two whole programs).
- ``streaming``: Structured Streaming ingestion of edge files and a running triangle count.
"""

DEFAULT_MAX_ID = 50000
