"""End-to-end pipelines that read raw tables to train models, publish scores and maintain tables."""
