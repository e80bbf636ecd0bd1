"""The steps of the delivery job as DataFrame transformations. They perform no I/O."""
