"""leadloom: Spark jobs that turn reactions on social posts into enriched CRM leads.

The package is organised by role:

* ``functions``  - column expressions (URL keys, name splitting, classifier text and replies)
* ``sources``    - declared-schema reads of stored tables and assembly of landed service pages
* ``operators``  - DataFrame -> DataFrame rules (refresh queue, upserts, diffs, reports)
* ``plans``      - whole jobs and named queries over a data folder, plus the versioned table store
* ``streaming``  - incremental forms of the ingest and media jobs on Structured Streaming

The few functions that run on executors (the payload decoder, the classifier call, service calls)
are shipped with their code, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_AS_OF = "2024-07-01 00:00:00"
