"""Forecasters. Baselines are pure DataFrame plans; fitted models run one
series per task inside a grouped map."""
