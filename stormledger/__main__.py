from stormledger.cli import main

raise SystemExit(main())
