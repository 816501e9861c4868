"""Column functions: key hashing, strict integer parsing, text folding, protobuf encoding."""
