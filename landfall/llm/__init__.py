"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Other
columns are ignored or passed through, regardless of name. Ids may be null or duplicated.

==================  ==========================================================================
``quality``         Filters low-quality text with a bounded false rejection rate per stratum
``jaccard_join``    Matches near-duplicates by the Jaccard similarity of their word shingles
``repeats``         Finds and removes duplicate passages using suffix arrays
``pseudonyms``      Replaces PII with keyed, format-preserving pseudonyms
``secret_scan``     Scans for credentials and tracks what has already been scanned
``language``        Trains and runs language identification with bit-sliced Bloom filters
``bpe``             Encodes and decodes byte-level BPE
``packing``         Bin-packs tokenized documents into fixed-length sequences
``top_k``           Finds exact nearest neighbours by inner product
``archive``         Content-addressed storage for web captures; ``warc`` handles their file I/O
==================  ==========================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
