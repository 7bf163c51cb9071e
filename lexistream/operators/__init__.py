"""DataFrame operators: routing and gating, keyed stores, top-k, morphology,
interaction joins and recommendations."""
