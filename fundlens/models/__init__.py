"""Machine learning models: fund risk clustering, SIP lapse prediction and fund recommendations."""
