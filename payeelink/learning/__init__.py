"""Models trained on data steward reviews, customer profiles and the chat log."""
