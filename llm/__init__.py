"""llm: operators that prepare text for language-model training, run as Spark jobs.

Each module holds one operator with its own general interface, and the job
function that applies it to a folder of tables. Nothing outside this package
imports it.
"""

import sys

from pyspark import cloudpickle

# Functions travel with each job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
