-- The floating-point column "price", rounded half up to cents.
TRY_CAST(price::DOUBLE AS DECIMAL(12, 2))
