"""DataFrame-to-DataFrame transformations.

Any key may be heavily skewed, so operators pre-aggregate before shuffling, join with :mod:`.skew`
and order rows with :mod:`.sequences`. Operators that profile their input or materialize an
intermediate result trigger Spark jobs eagerly when called.
"""
