"""Text corpus preprocessing for language model training.

=================== ====================================================================================
``quality``         classify text quality with logistic regression over hashed word n-grams
``toxicity``        score toxicity with averaged subword embeddings, which also handle misspellings
``language``        identify a web page's language from its text, markup, URL and host
``exact_dedup``     find exact duplicates by sorting texts
``near_dedup``      cluster near-duplicates with weighted MinHash over TF-IDF shingles
``decontamination`` detect benchmark contamination in documents
``pii``             detect PII with patterns and a conditional random field
``secret_scan``     detect credentials with a single automaton for all rules
``bpe``             encode text as token IDs and decode it again
``warc``            read and write web archives compressed with a Zstandard dictionary
``queries``         run each of the above on the tables in a data directory
=================== ====================================================================================

All operators process the full text and treat null as an empty string. Operators that add columns preserve the
input columns, overwriting any with the same name as an added column.
"""

import sys

from pyspark import cloudpickle

# Serialize worker code by value with each task, so the package does not need to be installed on Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
