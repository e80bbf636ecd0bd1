"""End-to-end jobs that read inputs, compose operators and persist their output so that they can be restarted."""
