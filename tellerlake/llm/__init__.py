"""Text preprocessing for language-model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that, like the other packages, this one need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
