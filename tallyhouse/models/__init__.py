"""Models trained on order, payment and monitoring history.

Order and payment inputs must be preprocessed with ``operators.dedup.deduplicate_valid_events``.
Models that take a ``cutoff`` train only on earlier events and hold out later ones for evaluation.
"""
