"""Traffic analysis around alerts, and evaluation of the alert and police call-out rules."""
