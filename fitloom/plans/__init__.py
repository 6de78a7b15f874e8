"""Multi-step workflows: preprocessing, training and evaluation, tuning, tracking and scoring."""
