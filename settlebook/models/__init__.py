"""Models trained on the ledger: refund risk, demand, fees, costs, segmentation and settlement anomalies."""
