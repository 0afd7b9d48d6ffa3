SELECT range::INTEGER AS step_no, range * 0.005::DOUBLE AS threshold FROM range(201)
