"""Change feed transformations: conforming, net change computation, replay and auditing."""
